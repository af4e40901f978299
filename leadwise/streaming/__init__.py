"""Structured Streaming jobs that incrementally update tables as exports arrive.

Late-arriving bookings must count in their original month and position, so no job uses a watermark.
Counts, sums and latest versions are kept in Spark's state store, and facts go to its Parquet sink.
The two results that cannot be expressed as aggregate functions are computed by merging each
micro-batch with the previous result.
"""
