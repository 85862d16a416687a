WITH ratings AS (
    SELECT sheet, survey_date, leader, if(isfinite(cell), cell, NULL) AS rating
    FROM (SELECT *, unnest(['national', 'governor', 'mayor']) AS leader,
                 unnest([approval, approval_governor, approval_mayor]) AS cell FROM approval_sheet)
    WHERE survey_date IS NOT NULL
)
SELECT sheet, survey_date, leader, rating / 100 AS share, round_even(rating, 0)::BIGINT || '%' AS label,
       coalesce(rating BETWEEN 0 AND 100, false) AS on_chart
FROM ratings
QUALIFY count(rating) OVER (PARTITION BY sheet, leader) > 0
