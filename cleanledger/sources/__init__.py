"""Sources and sinks: raw CSV reading, landing audits and named tables in a shared folder."""
