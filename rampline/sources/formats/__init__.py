"""Parsers for the message bodies that tools and agents send, written as Spark expressions.

Each ``parse`` takes raw payloads of its format and returns one row per line, entry or span, valid
or not. Every row has ``payload_id``, ``received_ts``, its position in the body, ``reason`` (null if
valid) and ``raw`` (the text to quarantine). The position is null if the entire body is invalid.
"""
