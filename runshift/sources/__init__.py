"""Store backends for reading and writing tracking data."""
