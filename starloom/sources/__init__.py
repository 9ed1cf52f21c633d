"""Sources and sinks: raw tables, extract lines and the versioned warehouse store."""
