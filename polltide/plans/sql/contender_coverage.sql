-- uses: poll_numbers, named_rows, race_contenders
WITH asked AS (
    SELECT p.race_id, p.poll_no, c.contender, c.place, EXISTS (
        SELECT 1 FROM named_rows x
        WHERE x.race_id = p.race_id AND x.poll_no = p.poll_no AND x.renamed = c.contender) AS found
    FROM poll_numbers p LEFT JOIN race_contenders c USING (race_id)
)
SELECT race_id, poll_no, count(contender)::INTEGER AS n_required, count_if(found)::INTEGER AS n_found,
       coalesce(string_agg(contender, '|' ORDER BY place) FILTER (NOT found), '') AS missing,
       n_found = n_required AS complete
FROM asked
GROUP BY race_id, poll_no
