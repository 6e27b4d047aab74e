SELECT DISTINCT CAST(strftime(event_timestamp, '%Y%m%d') AS INTEGER) AS date_sk, CAST(event_timestamp AS DATE) AS full_date,
       CAST(year(event_timestamp) AS INTEGER) AS year, CAST(month(event_timestamp) AS INTEGER) AS month,
       CAST(day(event_timestamp) AS INTEGER) AS day, strftime(event_timestamp, '%A') AS day_of_week
FROM stg
