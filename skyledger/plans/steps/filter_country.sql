SELECT * FROM airlines WHERE country = 'United States'
