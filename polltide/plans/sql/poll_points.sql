-- uses: polls_clean, clean_poll_list
SELECT race_id, poll_no, option, p.end_date AS point_date, c.quality IS NOT NULL AS polled,
       coalesce(c.pct, if(zero_fill, 0, NULL)) AS pct, if(zero_fill OR polled, o.colour, NULL) AS colour,
       p.quality
FROM clean_poll_list p
JOIN (SELECT DISTINCT race_id, option, colour FROM polls_clean) o USING (race_id)
JOIN races USING (race_id)
LEFT JOIN polls_clean c USING (race_id, poll_no, option)
