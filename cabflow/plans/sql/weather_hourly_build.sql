WITH @@weather@@
SELECT * FROM hourly
