-- uses: clean_poll_list, poll_figure_texts, spanish_months
WITH texts AS (
    SELECT race_id, poll_no,
           max(shown) FILTER (option = contenders[1]) AS first_share,
           max(shown) FILTER (option = contenders[2]) AS second_share,
           max(shown) FILTER (figure = 'lead') AS lead_text,
           max(shown) FILTER (option = contenders[3]) AS third_share,
           max(shown) FILTER (option = 'Ns/Nc') AS undecided_share,
           max(shown) FILTER (option = 'Otro') AS other_share,
           max(shown) FILTER (figure = 'error') AS error_text
    FROM poll_figure_texts JOIN races USING (race_id)
    GROUP BY race_id, poll_no
)
SELECT race_id, poll_no, row_number() OVER (PARTITION BY race_id ORDER BY end_date, poll_no) AS row_no, house,
       first_share, second_share, lead_text, third_share, undecided_share, other_share,
       strftime(end_date, '%d-') || month_name[:3] || strftime(end_date, '-%y') AS end_text,
       format('{:,}', n_resp) AS n_text, error_text, survey_mode
FROM clean_poll_list JOIN texts USING (race_id, poll_no) JOIN spanish_months ON month_no = month(end_date)
