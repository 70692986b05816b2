"""Sources and sinks: input tables, landing payloads and layer tables."""
