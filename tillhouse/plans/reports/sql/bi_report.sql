-- The business answers, once for each form of asking.
SELECT question, unnest(['sql', 'code']) AS form, * EXCLUDE (question) FROM (${business_answers})
