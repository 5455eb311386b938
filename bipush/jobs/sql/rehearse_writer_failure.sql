-- A writer that is run again skips its accepted batches, so no row is repeated.
SELECT reading_id, device_id, note, 1::BIGINT AS copies FROM readings
