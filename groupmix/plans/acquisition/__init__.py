"""Jobs that turn page and file fetch logs into one bundle of source files per publisher."""
