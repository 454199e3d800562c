-- The current crime extract; its stored headers hold no spaces.
SELECT * FROM crime_2020
