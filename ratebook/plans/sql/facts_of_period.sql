SELECT * FROM facts WHERE year(process_date) = 2023
