-- Submissions with more than ten comments, all columns unchanged.
SELECT * FROM submissions WHERE num_comments > 10
