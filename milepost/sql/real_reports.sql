-- The emergency rows that report something.
SELECT * FROM emergency_data WHERE incident_type <> 'None'
