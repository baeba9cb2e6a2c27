-- Every songplays row twice, as two appends leave the table.
SELECT * FROM songplay_rows UNION ALL SELECT * FROM songplay_rows
