"""Column-level functions: id and time checks, patterns, request decoding,
validation rules, durations and outcome codes. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
