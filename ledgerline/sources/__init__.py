"""Sources and sinks: workbooks, landed export payloads and the member export."""
