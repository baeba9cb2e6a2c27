-- The 20 songs with most songplays rows, ties by song id.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, songid ASC) AS INTEGER) AS rank,
  songid, count(*) AS plays, count(DISTINCT userid) AS users
FROM songplay_rows WHERE songid IS NOT NULL
GROUP BY songid
ORDER BY plays DESC, songid ASC
LIMIT 20
