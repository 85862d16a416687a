-- uses: polls_typed
WITH RECURSIVE addresses AS (
    SELECT DISTINCT sheet, poll_id, source_url FROM poll_sheet WHERE poll_id IS NOT NULL AND source_url <> ''
), fieldworks AS (
    SELECT DISTINCT sheet, poll_id, house, start_date, end_date, n_resp FROM polls_typed
), links AS (
    SELECT sheet, a.poll_id AS here, b.poll_id AS there FROM addresses a JOIN addresses b USING (sheet, source_url)
    UNION
    SELECT sheet, a.poll_id, b.poll_id
    FROM fieldworks a JOIN fieldworks b USING (sheet, house, start_date, end_date, n_resp)
), reach AS (
    SELECT sheet, poll_id, poll_id AS reached FROM fieldworks
    UNION
    SELECT r.sheet, r.poll_id, l.there FROM reach r JOIN links l ON l.sheet = r.sheet AND l.here = r.reached
)
SELECT sheet, poll_id, min(reached) AS group_id, count(*) AS group_size, poll_id <> group_id AS is_copy
FROM reach
GROUP BY sheet, poll_id
