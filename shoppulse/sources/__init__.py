"""Sources and sinks: fixed-schema table readers, stream readers, keyed writers."""
