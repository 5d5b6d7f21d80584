"""Table readers, the payload decoder, topic record parsers, stream sources and sinks."""
