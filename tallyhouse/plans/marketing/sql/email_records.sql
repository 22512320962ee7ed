-- uses: csv_records
FROM csv_records WHERE feed = 'email' AND list_has_all(header, ['JobID', 'SubscriberKey', 'EventDate', 'IsUnique'])
