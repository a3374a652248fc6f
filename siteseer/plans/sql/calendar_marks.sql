-- The calendar features of every reading.
WITH clock AS (
    SELECT reading_id, make_timestamp(epoch_us(ts)) AS t FROM node_series
)
SELECT reading_id, month(t)::INTEGER AS month_no, day(t)::INTEGER AS day_no, (isodow(t) - 1)::INTEGER AS weekday_no,
    hour(t)::INTEGER AS hour_no, (minute(t) // 15)::INTEGER AS quarter_hour,
    second(t) / 59 - 0.5 AS second_mark, minute(t) / 59 - 0.5 AS minute_mark, hour(t) / 23 - 0.5 AS hour_mark,
    (isodow(t) - 1) / 6 - 0.5 AS weekday_mark, (day(t) - 1) / 30 - 0.5 AS day_mark,
    (dayofyear(t) - 1) / 365 - 0.5 AS year_day_mark, (month(t) - 1) / 11 - 0.5 AS month_mark,
    (weekofyear(t) - 1) / 52 - 0.5 AS week_mark
FROM clock
