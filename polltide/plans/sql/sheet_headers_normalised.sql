-- uses: upload_lines
WITH RECURSIVE slugs AS (
    SELECT upload_id, cells,
           [trim(regexp_replace(strip_accents(lower(cell)), '[^a-z0-9]+', '_', 'g'), '_') FOR cell IN cells] AS s
    FROM upload_lines
    WHERE line_no = 1 AND cells IS NOT NULL
), passes AS (
    SELECT upload_id, cells, [if(regexp_matches(slug, '^[a-z]'), slug, 'x' || slug) FOR slug IN s] AS clean
    FROM slugs
    UNION ALL
    SELECT upload_id, cells, list_transform(clean, lambda here, i: if(
        list_position(clean, here) = i, here, here || '_' || len(list_filter(clean[:i], lambda x: x = here))))
    FROM passes
    WHERE list_unique(clean) < len(clean)
)
SELECT upload_id, generate_subscripts(cells, 1)::INTEGER AS position, unnest(cells) AS raw_header,
       unnest(clean) AS clean_name
FROM passes
WHERE list_unique(clean) = len(clean)
