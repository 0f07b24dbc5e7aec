-- The row that counts for each date.
SELECT cal_date, is_working_day, day_note
FROM dated_calendar WHERE cal_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY src_row) = 1
