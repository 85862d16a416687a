WITH labels AS (
    SELECT run_id, label, min(position) AS position
    FROM (SELECT run_id, unnest(node_labels) AS label, generate_subscripts(node_labels, 1) AS position
          FROM sampler_runs)
    WHERE regexp_full_match(label, 'x\[[1-9][0-9]{0,3},[1-9][0-9]{0,3}\]')
    GROUP BY ALL
), nodes AS (
    SELECT run_id, position, try_cast(regexp_extract(label, '([0-9]+),', 1) AS INTEGER) AS day,
           try_cast(regexp_extract(label, ',([0-9]+)', 1) AS INTEGER) AS k
    FROM labels
), options AS (
    SELECT run_id, regexp_replace(label, '^can_', '') AS option, min(k) AS k
    FROM (SELECT run_id, unnest(option_labels) AS label, generate_subscripts(option_labels, 1) AS k
          FROM sampler_runs)
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, sim, day, option, first_start + day AS est_date, colours[k] AS colour, theta
FROM (SELECT DISTINCT run_id, sim, unnest(thetas) AS theta, generate_subscripts(thetas, 1) AS position
      FROM sampler_chains)
JOIN nodes USING (run_id, position) JOIN options USING (run_id, k) JOIN sampler_runs USING (run_id)
WHERE isfinite(theta)
