SELECT * FROM petitions WHERE year(process_date) = 2023
