-- uses: report_poll_table, poll_figure_texts, race_contenders
WITH cells AS (
    SELECT race_id, poll_no, unnest([1, 3, 7, 8, 9, 10]) AS section, 0 AS place,
           unnest(['Casa Encuestadora', 'Diferencia ventaja (puntos)', 'Fecha de término', 'Total de entrevistas',
                   'Error', 'Tipo de levantamiento']) AS label,
           unnest([house, lead_text, end_text, n_text, error_text, survey_mode]) AS shown
    FROM report_poll_table
    UNION ALL
    SELECT t.race_id, poll_no,
           CASE WHEN place <= 2 THEN 2 WHEN place > 2 THEN 4
                WHEN option = 'Ns/Nc' THEN 5 WHEN option = 'Otro' THEN 6 ELSE 11 END,
           place, option, shown
    FROM poll_figure_texts t LEFT JOIN race_contenders c ON c.race_id = t.race_id AND contender = option
    WHERE figure = 'share'
)
SELECT race_id, row_no,
       row_number() OVER (PARTITION BY race_id, row_no ORDER BY section, place, label)::INTEGER AS position,
       label, nullif(shown, '') AS cell
FROM cells JOIN report_poll_table USING (race_id, poll_no)
