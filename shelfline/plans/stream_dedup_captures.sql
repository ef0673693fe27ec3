-- Every requested URL once per source and run, compared exactly as stored.
SELECT DISTINCT source, run_id, url FROM captures
