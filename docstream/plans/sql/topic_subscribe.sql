-- Records of the default subscription, copies included.
SELECT * FROM feed_messages WHERE topic IN ('family-intake', 'family-intake-retry')
