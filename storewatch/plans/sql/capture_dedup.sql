-- One row per capture_id without html, with html size and number of copies.
SELECT capture_id, any_value(report) AS report, any_value(cut_off) AS cut_off,
       any_value(captured_at) AS captured_at, any_value(dialog_text) AS dialog_text,
       any_value(error) AS error, any_value(region) AS region,
       CAST(any_value(length(html)) AS INTEGER) AS html_chars, CAST(count(*) AS INTEGER) AS copies
FROM captures GROUP BY capture_id
