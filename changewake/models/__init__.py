"""Models trained on user activity. Input events follow the `event_facts` schema."""
