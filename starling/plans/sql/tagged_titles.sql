-- Every merged title with the dictionary entities it names: token spans joined to the dictionary,
-- the longest match at each start, then leftmost matches that do not overlap, in text order.
WITH numbered AS (
  SELECT row_number() OVER () AS rid, title, year, month, day,
    list_filter(
      list_transform(regexp_split_to_array(coalesce(title, ''), '\s+'),
        lambda t: regexp_replace(t, '^[,.;:!?"()`]+|[,.;:!?"()`]+$', '', 'g')),
      lambda t: t <> '') AS tokens
  FROM merged_titles
), starts AS (
  SELECT rid, tokens, unnest(range(len(tokens))) AS start FROM numbered
), lengths AS (
  SELECT unnest(range(1, 1 + (SELECT max(len(string_split(text, ' '))) FROM dictionary_labels))) AS n
), spans AS (
  SELECT rid, start, n, array_to_string(tokens[start + 1 : start + n], ' ') AS text
  FROM starts, lengths WHERE start + n <= len(tokens)
), longest AS (
  SELECT s.rid, s.start, arg_max({'n': s.n, 'text': s.text, 'label': d.label}, s.n) AS m
  FROM spans s JOIN dictionary_labels d ON s.text = d.text
  GROUP BY s.rid, s.start
), chosen AS (
  SELECT rid,
    list_reduce(
      list({'start': start, 'n': m.n, 'text': m.text, 'label': m.label} ORDER BY start),
      lambda acc, c: CASE WHEN c.start >= acc.next
        THEN {'next': c.start + c.n, 'out': list_append(acc.out, {'text': c.text, 'label': c.label})}
        ELSE acc END,
      {'next': 0::BIGINT, 'out': []::STRUCT(text VARCHAR, label VARCHAR)[]}).out AS entities
  FROM longest GROUP BY rid
)
SELECT n.title, n.year, n.month, n.day,
  coalesce(c.entities, []::STRUCT(text VARCHAR, label VARCHAR)[]) AS entities
FROM numbered n LEFT JOIN chosen c ON n.rid = c.rid
