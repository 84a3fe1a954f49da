"""Sources and sinks: raw table readers, staging, calendar, archive loading, publishing."""
