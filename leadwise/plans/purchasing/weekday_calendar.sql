-- Every valid day, with the number of Mondays to Fridays up to and including it.
SELECT day, sum((isodow(day) <= 5)::INT) OVER (ORDER BY day) AS weekdays
FROM (SELECT DATE '1899-12-25' + range::INT AS day FROM range(109600))
