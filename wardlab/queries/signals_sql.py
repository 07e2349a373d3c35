"""DuckDB SQL equivalents of the `signals` queries that do not require a neural network."""

from wardlab.sources.tables import SAMPLE_COLUMNS

COMPLETE_SEGMENTS = f"""
SELECT segment_id, split_name, [{", ".join(SAMPLE_COLUMNS)}] AS samples, if(y BETWEEN 1 AND 5, y - 1, NULL) AS label
FROM eeg_segments WHERE {" AND ".join(f"isfinite({name})" for name in SAMPLE_COLUMNS)}"""

SIGNAL_LAYOUTS = f"""
SELECT segment_id, label, samples AS flat, [samples] AS channel_first, [[x] FOR x IN samples] AS channel_last
FROM ({COMPLETE_SEGMENTS})"""
