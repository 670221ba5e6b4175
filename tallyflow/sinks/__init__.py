"""Writers: text lines into folders, and validated tables with their quarantine."""
