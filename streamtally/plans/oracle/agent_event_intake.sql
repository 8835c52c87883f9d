SELECT headers, body, landed FROM agent_events
