"""Column expressions: event time, record framing and the Avro binary encoding."""
