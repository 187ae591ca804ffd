-- Each reading's sensor id.
SELECT seq, id FROM readings
