WITH messages AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS message_no
    FROM conversations
    WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL
), questions AS (
    SELECT * FROM messages
    WHERE role = 'user'
    QUALIFY message_no = max(message_no) OVER (PARTITION BY conv_id)
)
SELECT question.conv_id, question.turn AS question_turn, count(*) AS message_count,
       'Ngữ cảnh trước đó:' || chr(10)
       || string_agg(said.role || ': ' || said.text, chr(10) ORDER BY said.message_no)
       || chr(10) || 'Câu hỏi hiện tại: ' || question.text AS prompt
FROM questions AS question
JOIN messages AS said ON said.conv_id = question.conv_id AND said.message_no <= question.message_no
GROUP BY question.conv_id, question.turn, question.text
