-- Every event time in epoch milliseconds and as its whole UTC second.
SELECT ts, make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time FROM app_events
