-- The ten most mentioned cleaned entities of each month with their mention counts.
SELECT month, text, label, mentions AS mentions_est FROM monthly_top_ten
