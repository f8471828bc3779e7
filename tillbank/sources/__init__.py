"""Sources: project tables, raw inbox files, report and bank layouts, seed documents."""
