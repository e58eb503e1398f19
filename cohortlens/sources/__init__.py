"""Sources and sinks: table folders, headered CSV, concept sets, weights and scaling stats."""
