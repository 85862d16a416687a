-- uses: poll_numbers
SELECT race_id, poll_no, p.start_date AS raw_start,
       if(p.start_date = end_date, p.start_date - 1, p.start_date) AS start_date, end_date,
       if(p.start_date = end_date, 1, end_date - p.start_date)::INTEGER AS field_days,
       CASE WHEN p.start_date IS NULL OR end_date IS NULL THEN 'missing'
            WHEN end_date < p.start_date THEN 'reversed'
            WHEN end_date = p.start_date THEN 'shifted' ELSE 'kept' END AS status
FROM poll_numbers p
