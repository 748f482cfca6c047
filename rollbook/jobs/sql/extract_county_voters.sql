-- One county's voter rows in all snapshots.
SELECT * FROM voter WHERE county_code = 'MAN'
