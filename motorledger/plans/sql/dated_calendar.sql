-- All calendar rows with their date.
SELECT *,
       CASE WHEN cal_year BETWEEN 1000 AND 9999
            THEN TRY(make_date(cal_year, cal_month, cal_day)) END AS cal_date
FROM work_calendar
