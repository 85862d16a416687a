-- uses: clean_poll_list, spanish_months
WITH tallies AS (
    SELECT race_id, sheet, election_date, count(poll_no) AS n_polls, min(start_date) AS first_start,
           max(end_date) AS last_poll
    FROM races LEFT JOIN clean_poll_list USING (race_id)
    GROUP BY ALL
)
SELECT race_id, n_polls, first_start, last_poll,
       strftime(last_poll, '%d de ') || month_name || ' ' || year(last_poll) AS last_poll_text,
       'LUNES 20 DE MAYO DE 2024' AS cover_date, 'ENCUESTAS ' || upper(sheet) || ' ' || year(election_date) AS title
FROM tallies LEFT JOIN spanish_months ON month_no = month(last_poll)
