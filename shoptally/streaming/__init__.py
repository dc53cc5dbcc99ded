"""The event processor and the live tables maintained by Structured Streaming."""
