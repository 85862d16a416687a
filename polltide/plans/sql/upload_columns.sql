-- For each upload and expected column, the position of the header that fills it, if there is one.
-- uses: sheet_headers_normalised
WITH expected AS (
    SELECT upload_id, sheet, unnest(map_entries(MAP {
        'id': 'poll_id', 'casa_encuestadora': 'house', 'numero_de_entrevistas': 'n_resp',
        'error_muestral': 'margin_error', 'levantamiento': 'survey_mode', 'tipo_de_levantamiento': 'survey_mode',
        'fecha_de_publicacion': 'pub_date', 'inicio': 'start_date', 'final': 'end_date',
        'tipo_de_pregunta': 'question', 'careo': 'matchup', 'candidato_publicado': 'candidate_published',
        'candidato_modelo': 'candidate', 'partido_o_alianza': 'party',
        'intencion_de_voto_por_partido_bruta': 'pct_party',
        'intencion_de_voto_por_candidato_bruta': 'pct_candidate'})) AS meaning
    FROM sheet_uploads
)
SELECT e.upload_id, meaning.value AS column_name, min(position) AS position
FROM expected e
LEFT JOIN sheet_headers_normalised h
    ON h.upload_id = e.upload_id AND clean_name = meaning.key AND position <= if(sheet = 'Nacional', 17, 27)
GROUP BY ALL
