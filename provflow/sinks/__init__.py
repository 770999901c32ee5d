"""Writers: notification logs, pair text and JSON, count text, topics."""
