SELECT DISTINCT * REPLACE (${known_measures}) FROM manifest_updates
