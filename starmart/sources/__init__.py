"""Sources and sinks: raw JSON inputs, typed staging loads, and the table
writers of the star schema."""
