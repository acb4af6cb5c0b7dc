-- Uses: monthly_excess
SELECT * EXCLUDE (r2) FROM monthly_excess WHERE causa_capitulo <> ''
