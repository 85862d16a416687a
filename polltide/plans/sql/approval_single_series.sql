SELECT sheet, row_number() OVER (PARTITION BY sheet ORDER BY survey_date, rating) AS point_no, survey_date,
       rating / 100 AS share, round_even(rating, 0)::BIGINT || '%' AS label,
       coalesce(rating BETWEEN 50 AND 100, false) AS on_chart
FROM (SELECT *, if(isfinite(approval), approval, NULL) AS rating FROM approval_sheet)
WHERE survey_date IS NOT NULL
