-- uses: report_kpis, poll_totals_check, effective_counts, run_shares, race_contenders, report_annex_pages
WITH forecast AS (
    SELECT race_id, option FROM run_shares WHERE run = 'election'
    UNION
    SELECT race_id, contender FROM race_contenders
    WHERE race_id IN (SELECT race_id FROM run_shares WHERE run = 'election')
), counts AS (
    SELECT race_id, sheet, kind, n_polls, last_poll,
           (SELECT count(*) FROM poll_totals_check x WHERE x.race_id = r.race_id AND status IN ('over', 'under'))
               AS n_not_100,
           (SELECT count(*) FROM effective_counts x WHERE x.race_id = r.race_id) AS n_estimates,
           (SELECT count(*) FROM forecast x WHERE x.race_id = r.race_id AND option NOT IN ('Otro', 'Ns/Nc'))
               AS n_win_rows,
           (SELECT count(DISTINCT page) FROM report_annex_pages x WHERE x.race_id = r.race_id) AS n_pages
    FROM races r JOIN report_kpis USING (race_id)
)
SELECT race_id, sheet, kind,
       CASE WHEN n_polls = 0 THEN 'no_polls' WHEN n_estimates = 0 THEN 'no_model' ELSE 'ok' END AS status,
       * EXCLUDE (race_id, sheet, kind)
FROM counts
