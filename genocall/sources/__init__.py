"""Reading and writing tables: call exports, the probe manifest, the
feature store and delimited prediction and report files."""
