SELECT * REPLACE (
    CASE consumer_unit WHEN 69 THEN 1000041 WHEN 396 THEN 1000042 WHEN 5216 THEN 1000040
        ELSE consumer_unit END AS consumer_unit
)
FROM facts
