"""Sources and sinks: data-set tables, CSV folders, key lists and the page archive."""
