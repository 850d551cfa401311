-- needs: timing_matrix
WITH cells AS (
    SELECT report_date, 0 AS hour, h00 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 1 AS hour, h01 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 2 AS hour, h02 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 3 AS hour, h03 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 4 AS hour, h04 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 5 AS hour, h05 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 6 AS hour, h06 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 7 AS hour, h07 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 8 AS hour, h08 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 9 AS hour, h09 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 10 AS hour, h10 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 11 AS hour, h11 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 12 AS hour, h12 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 13 AS hour, h13 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 14 AS hour, h14 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 15 AS hour, h15 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 16 AS hour, h16 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 17 AS hour, h17 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 18 AS hour, h18 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 19 AS hour, h19 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 20 AS hour, h20 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 21 AS hour, h21 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 22 AS hour, h22 AS value FROM timing_matrix
    UNION ALL SELECT report_date, 23 AS hour, h23 AS value FROM timing_matrix
), pos AS (SELECT * FROM cells WHERE value > 0),
b AS (SELECT min(value) AS lo, max(value) AS hi FROM pos)
SELECT report_date, CAST(hour AS BIGINT) AS hour, value,
    least(greatest((value - lo) / greatest(hi - lo, 1.0), 0.0), 1.0) AS intensity
FROM pos, b
