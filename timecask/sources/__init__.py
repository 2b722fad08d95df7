"""Reading and writing the stores and the topic: history, online table, topic records, push sinks."""
