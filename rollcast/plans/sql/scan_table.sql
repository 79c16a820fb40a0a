-- The loans table as declared.
SELECT * FROM loans
