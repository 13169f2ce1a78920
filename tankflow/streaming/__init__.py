"""Streaming jobs: the sample table, the event report and the calibration,
kept current from a stream of landed sample files."""
