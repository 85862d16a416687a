-- Each poll's shares, lead and margin of error with one decimal, rounded half to even.
-- uses: poll_points, clean_poll_list
WITH shares AS (
    SELECT race_id, poll_no, 'share' AS figure, option, pct::VARCHAR::DECIMAL(30, 15) AS amount FROM poll_points
), figures AS (
    SELECT * FROM shares
    UNION ALL
    SELECT race_id, poll_no, 'lead', NULL, a.amount - b.amount
    FROM shares a JOIN shares b USING (race_id, poll_no) JOIN races USING (race_id)
    WHERE a.option = contenders[1] AND b.option = contenders[2]
    UNION ALL
    SELECT race_id, poll_no, 'error', NULL, margin_error::VARCHAR::DECIMAL(30, 15) FROM clean_poll_list
), rounded AS (
    SELECT *, amount * 10 AS t, if(abs(t - trunc(t)) = 0.5 AND trunc(t) % 2 = 0, trunc(t), round(t))::BIGINT AS tenths
    FROM figures
)
SELECT race_id, poll_no, figure, option,
       if(tenths < 0, '-', '') || (abs(tenths) // 10) || '.' || (abs(tenths) % 10) || if(figure = 'lead', '', '%')
           AS shown
FROM rounded
