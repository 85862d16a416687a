-- uses: polls_clean
WITH cells AS (
    UNPIVOT (SELECT race_id, COLUMNS(* EXCLUDE (race_id)) IS NULL FROM polls_clean)
    ON COLUMNS(* EXCLUDE (race_id)) INTO NAME column_name VALUE is_missing
)
SELECT race_id, column_name, count(*) AS n_rows, count_if(is_missing)::BIGINT AS n_null,
       n_null / n_rows AS null_share
FROM cells
GROUP BY race_id, column_name
